-- with: reconcile_churn
select 'SUBSCRIPTION_DATA' as analysis_type, count(*) as total_subscriptions,
       count(end_date) as ended_subscriptions, count(*) - count(end_date) as active_subscriptions
from crm_subscriptions
union all
select 'CHURN_DATA', count(*), 0, 0 from crm_churn_events
union all
select 'DATA_QUALITY_ISSUES', count(*), count(case when data_quality_issue = 'NO_CHURN_RECORD' then 1 end),
       count(case when data_quality_issue = 'DATE_MISMATCH' then 1 end)
from reconcile_churn
