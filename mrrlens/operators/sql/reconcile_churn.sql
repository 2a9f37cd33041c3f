select s.account_id, s.subscription_id, s.end_date as subscription_end_date, s.plan_tier, s.seats,
       e.churn_event_id, case when e.churn_event_id is not null then 'MATCH' else 'NO_CHURN_RECORD' end
         as data_quality_issue
from crm_subscriptions s
left join crm_churn_events e on e.account_id = s.account_id and e.churn_date = s.end_date
where s.end_date is not null and s.account_id is not null
