with book as (
    select account_id, sum(case when mrr_amount > 0 then mrr_amount when plan_tier = 'Enterprise' then seats * 100
                                when plan_tier = 'Pro' then seats * 50 when plan_tier = 'Basic' then seats * 25 else 0 end) as mrr
    from crm_subscriptions
    where not is_trial and start_date <= date '2024-12-31' and (end_date is null or end_date > date '2024-12-31')
    group by account_id
),
used as (
    select s.account_id, sum(u.usage_duration_secs) filter (u.usage_date > date '2024-12-31' - 90) as recent,
           sum(u.usage_duration_secs) filter (u.usage_date <= date '2024-12-31' - 90) as prior
    from crm_feature_usage u join crm_subscriptions s using (subscription_id)
    where u.usage_date <= date '2024-12-31' and u.usage_date > date '2024-12-31' - 180
      and u.usage_id in (select usage_id from crm_feature_usage group by usage_id having count(*) = 1)
    group by s.account_id
),
helped as (
    select account_id, avg(satisfaction_score) <= 3 as low, bool_or(escalation_flag) as escalated,
           count(*) filter (try_cast(left(submitted_at, 10) as date) >= date '2024-12-31' - 90) >= 5 as busy
    from crm_support_tickets group by account_id
)
select a.account_id, a.account_name, coalesce(b.mrr, 0)::double as current_mrr,
       coalesce(u.recent / 60, 0) as usage_minutes_90d, coalesce(u.prior / 60, 0) as prior_usage_minutes_90d,
       case when u.prior > 0 then (coalesce(u.recent, 0) / 60 - u.prior / 60) / (u.prior / 60) * 100 end as usage_change_pct,
       coalesce(h.low, false) as has_low_satisfaction, coalesce(h.escalated, false) as has_escalations,
       coalesce(h.busy, false) as high_ticket_volume,
       coalesce(h.low, false)::bigint + coalesce(h.escalated, false)::bigint + coalesce(h.busy, false)::bigint as risk_score
from crm_accounts a join book b using (account_id) left join used u using (account_id) left join helped h using (account_id)
