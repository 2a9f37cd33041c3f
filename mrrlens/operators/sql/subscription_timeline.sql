select 'stg_subscriptions' as source_table, account_id, subscription_id, plan_tier, seats, start_date, end_date,
       case when end_date is not null then 'ENDED' else 'ACTIVE' end as subscription_status,
       upgrade_flag, downgrade_flag
from crm_subscriptions
