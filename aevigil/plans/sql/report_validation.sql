-- report_validation: what the query returns, in DuckDB SQL over the landed tables.
select report_id, file_name, landed_at, report_date, drug_name, seriousness_score, reason
from (
    select *, case
        when not ends_with(file_name, '.csv') then 'partial_file'
        when report_id is null then 'missing_id'
        when date_strict is null then 'bad_date'
        when drug_name is null or regexp_matches(drug_name, '^[\s\x1c-\x1f   -     　]*$') then 'missing_drug'
        when seriousness_score is null or seriousness_score < 1 or seriousness_score > 10 then 'bad_score'
    end as reason
    from (
        select *,
            case when regexp_matches(report_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                then try_strptime(report_date, '%Y-%m-%d')::date end as date_strict
        from ae_reports
    )
) where reason is not null
