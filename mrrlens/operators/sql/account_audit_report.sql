-- with: subscription_timeline, churn_history, reconcile_churn, reconciliation_summary
select 'SUBSCRIPTIONS' as section, account_id, subscription_id, plan_tier, seats, start_date, end_date,
       subscription_status, upgrade_flag, downgrade_flag, null::varchar as churn_event_id, null::date as churn_date,
       null::varchar as churn_reason, null::double as refund_amount_usd, null::boolean as preceding_upgrade_flag,
       null::boolean as preceding_downgrade_flag, null::boolean as is_reactivation,
       null::date as subscription_end_date, null::varchar as data_quality_issue, null::varchar as analysis_type,
       null::bigint as total_subscriptions, null::bigint as ended_subscriptions, null::bigint as active_subscriptions
from subscription_timeline
union all
select 'CHURN_EVENTS', account_id, null, null, null, null, null, null, null, null, churn_event_id, churn_date,
       churn_reason, refund_amount_usd, preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation,
       null, null, null, null, null, null
from churn_history
union all
select 'QUALITY_ISSUES', account_id, subscription_id, plan_tier, seats, null, null, null, null, null,
       churn_event_id, null, null, null, null, null, null, subscription_end_date, data_quality_issue,
       null, null, null, null
from reconcile_churn
union all
select 'SUMMARY', null, null, null, null, null, null, null, null, null, null, null, null, null, null, null, null,
       null, null, analysis_type, total_subscriptions, ended_subscriptions, active_subscriptions
from reconciliation_summary
