with months as (select unnest(generate_series(timestamp '2023-01-01', timestamp '2024-12-01', interval 1 month))::date as d),
observed as (
    select distinct m.d, s.account_id
    from months m join crm_subscriptions s on not s.is_trial and s.start_date < m.d and (s.end_date is null or s.end_date >= m.d)
    where s.account_id in (select account_id from crm_accounts)
),
filed as (select *, try_cast(left(submitted_at, 10) as date) as day from crm_support_tickets),
flagged as (
    select o.d, o.account_id, coalesce(avg(t.satisfaction_score) <= 3, false) as low, coalesce(bool_or(t.escalation_flag), false) as escalated,
           count(*) filter (t.day >= o.d - 90) >= 5 as busy,
           exists (select 1 from crm_churn_events c where c.account_id = o.account_id and date_trunc('month', c.churn_date) = o.d) as churned
    from observed o left join filed t on t.account_id = o.account_id and t.day < o.d
    group by o.d, o.account_id
),
long as (
    select 'has_low_satisfaction' as risk_flag, low as flag, churned from flagged
    union all select 'has_escalations', escalated, churned from flagged
    union all select 'high_ticket_volume', busy, churned from flagged
),
counted as (
    select f.risk_flag, count(*) filter (flag) as flagged_observations, count(*) filter (flag and churned) as flagged_churned,
           count(*) filter (not flag) as other_observations, count(*) filter (not flag and churned) as other_churned
    from (values ('has_low_satisfaction'), ('has_escalations'), ('high_ticket_volume')) f(risk_flag) left join long using (risk_flag)
    group by f.risk_flag
)
select *, flagged_churned / nullif(flagged_observations, 0) as flagged_churn_rate, other_churned / nullif(other_observations, 0) as other_churn_rate,
       flagged_churned / nullif(flagged_observations, 0) / nullif(other_churned / nullif(other_observations, 0), 0) as lift
from counted
