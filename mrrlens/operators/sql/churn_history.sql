select 'stg_churn_events' as source_table, churn_event_id, account_id, churn_date, reason_code as churn_reason,
       refund_amount_usd, preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation
from crm_churn_events
