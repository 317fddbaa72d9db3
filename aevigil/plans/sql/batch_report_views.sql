-- batch_report_views: what the query returns, in DuckDB SQL over the landed tables.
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
),
risk as (select drug_name, count(report_id)::double * avg(seriousness_score)::double as v from r group by drug_name),
views as (
    select 'top_risk_scores' as view, drug_name, null::varchar as adverse_event, null::varchar as report_month, v as value,
           row_number() over (order by v desc nulls last, drug_name asc nulls first) as rn
    from risk
    union all
    select 'top_reported_drugs', drug_name, null, null, n::double,
           row_number() over (order by n desc nulls last, drug_name asc nulls first)
    from (select drug_name, count(report_id) as n from r group by drug_name)
    union all
    select 'top_severe_drugs', drug_name, null, null, n::double,
           row_number() over (order by n desc nulls last, drug_name asc nulls first)
    from (select drug_name, count(report_id) as n from r where is_severe group by drug_name)
    union all
    select 'top_frequent_events', null, adverse_event, null, n::double,
           row_number() over (order by n desc nulls last, adverse_event asc nulls first)
    from (select adverse_event, count(report_id) as n from r group by adverse_event)
    union all
    select 'top_severe_events', null, adverse_event, null, a,
           row_number() over (order by a desc nulls last, adverse_event asc nulls first)
    from (select adverse_event, avg(seriousness_score)::double as a from r group by adverse_event)
    union all
    select 'top_hospitalization_signals', drug_name, adverse_event, null, n::double,
           row_number() over (order by n desc nulls last, drug_name asc nulls first, adverse_event asc nulls first)
    from (select drug_name, adverse_event, count(report_id) as n from r where hosp_like group by drug_name, adverse_event)
    union all
    select 'monthly_timeline', null, null, month_lenient, n::double,
           row_number() over (order by month_lenient asc nulls first)
    from (select month_lenient, count(report_id) as n from r group by month_lenient)
)
select view, rn::int as rank, drug_name, adverse_event, report_month, value
from views
where (view = 'monthly_timeline' and rn <= 12)
   or (view = 'top_hospitalization_signals' and rn <= 15)
   or (view not in ('monthly_timeline', 'top_hospitalization_signals') and rn <= 10)
