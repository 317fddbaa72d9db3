-- publish_summaries: what the query returns, in DuckDB SQL over the landed tables.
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
select 'top_reported_drugs' as summary, drug_name, null::varchar as adverse_event, null::varchar as report_month,
       'total_reports' as measure, count(report_id)::double as value
from r group by drug_name
union all
select 'severe_reported_drugs', drug_name, null, null, 'severe_reports', count(report_id)::double
from r where is_severe group by drug_name
union all
select 'frequent_adverse_events', null, adverse_event, null, 'event_count', count(report_id)::double
from r group by adverse_event
union all
select 'severe_adverse_events', null, adverse_event, null, 'avg_seriousness_score', avg(seriousness_score)::double
from r group by adverse_event
union all
select 'temporal_analysis', null, null, month_lenient, 'total_reports', count(report_id)::double
from r group by month_lenient
union all
select 'temporal_analysis', null, null, month_lenient, 'severe_reports', sum(case when is_severe then 1 else 0 end)::double
from r group by month_lenient
union all
select 'drug_risk_scores', drug_name, null, null, 'total_reports', count(report_id)::double
from r group by drug_name
union all
select 'drug_risk_scores', drug_name, null, null, 'avg_seriousness', avg(seriousness_score)::double
from r group by drug_name
union all
select 'drug_risk_scores', drug_name, null, null, 'custom_risk_score', count(report_id)::double * avg(seriousness_score)::double
from r group by drug_name
union all
select 'hospitalization_signals', drug_name, adverse_event, null, 'hospitalization_count', count(report_id)::double
from r where hosp_like group by drug_name, adverse_event
