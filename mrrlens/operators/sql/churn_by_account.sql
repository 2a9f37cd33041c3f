with ranked as (
    select *, row_number() over (partition by account_id
                                 order by churn_date desc nulls last, churn_event_id desc) as rn
    from crm_churn_events
),
agg as (
    select account_id, max(churn_date) as last_churn_event_date, sum(refund_amount_usd) as total_refund_amount,
           count(*) as total_churn_events
    from crm_churn_events group by account_id
)
select a.account_id, a.account_name, a.industry, a.country, a.signup_date, a.referral_source, a.plan_tier,
       a.seats, a.is_trial, a.churn_flag as customer_churn_flag,
       case when a.churn_flag then g.last_churn_event_date end as customer_churn_date,
       g.last_churn_event_date, r.reason_code as latest_churn_reason, g.total_refund_amount,
       r.preceding_upgrade_flag as latest_preceding_upgrade_flag,
       r.preceding_downgrade_flag as latest_preceding_downgrade_flag,
       r.is_reactivation as latest_is_reactivation, g.total_churn_events
from crm_accounts a
join agg g on g.account_id = a.account_id
join ranked r on r.account_id = a.account_id and r.rn = 1
