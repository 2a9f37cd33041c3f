select 'stg_accounts' as source_table, account_id, account_name, industry, country, signup_date,
       referral_source, plan_tier, seats, is_trial, churn_flag as customer_churn_flag,
       null::varchar as churn_event_id, null::date as churn_date, null::varchar as churn_reason,
       null::double as refund_amount_usd, null::boolean as preceding_upgrade_flag,
       null::boolean as preceding_downgrade_flag, null::boolean as is_reactivation
from crm_accounts
union all
select 'stg_churn_events', account_id, null, null, null, null, null, null, null, null, null,
       churn_event_id, churn_date, reason_code, refund_amount_usd, preceding_upgrade_flag,
       preceding_downgrade_flag, is_reactivation
from crm_churn_events
