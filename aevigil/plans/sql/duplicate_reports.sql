-- duplicate_reports: what the query returns, in DuckDB SQL over the landed tables.
with reports as (
    select *,
        case when regexp_matches(_t, '(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?$')
            then try_strptime(substr(_t, 1, 4)
                || '-' || coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1')
                || '-' || coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'),
                '%Y-%m-%d')::date
        end as date_lenient,
        case when regexp_matches(report_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            then try_strptime(report_date, '%Y-%m-%d')::date
        end as date_strict
    from (
        select *, regexp_replace(report_date, '^[\s\x00-\x1f]+|[\s\x00-\x1f]+$', '', 'g') as _t
        from ae_reports
        where ends_with(file_name, '.csv')
    )
),
r as (
    select *,
        strftime(date_lenient, '%Y-%m') as month_lenient,
        strftime(date_strict, '%Y-%m') as month_strict,
        coalesce(severity in ('Severe', 'High', 'Grave'), false) as is_severe,
        coalesce(contains(outcome, 'Hospital') or contains(outcome, 'hospital'), false) as hosp_like,
        coalesce(contains(lower(outcome), 'hospital'), false) as hosp_ci
    from reports
)
select report_id, count(*) as copies,
    count(distinct (report_date, drug_name, drug_class, adverse_event, severity, outcome, age_group, country,
                    manufacturer, source_type, seriousness_score)) as versions,
    count(distinct file_name) as files, min(landed_at) as first_landed, max(landed_at) as last_landed
from r where report_id is not null
group by report_id having count(*) > 1
