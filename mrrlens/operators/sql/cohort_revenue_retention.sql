-- with: subscription_months
with am as (
    select account_id, month_start, sum(calculated_mrr) as mrr
    from subscription_months where is_trial = false and account_id is not null
    group by account_id, month_start
),
firsts as (select account_id, min(month_start) as cohort_month from am where mrr > 0 group by account_id),
sizes as (select cohort_month, count(*) as cohort_accounts from firsts group by cohort_month),
grid as (
    select s.cohort_month, s.cohort_accounts, g.m::date as month_start
    from sizes s,
         generate_series(s.cohort_month::timestamp,
                         (select max(month_start) from subscription_months)::timestamp, interval 1 month) as g(m)
),
totals as (
    select f.cohort_month, a.month_start, sum(a.mrr) as mrr, count(case when a.mrr > 0 then 1 end) as active_accounts
    from am a join firsts f on f.account_id = a.account_id
    where a.month_start >= f.cohort_month
    group by f.cohort_month, a.month_start
)
select g.cohort_month, g.month_start,
       (date_diff('month', g.cohort_month, g.month_start))::integer as months_since_start,
       g.cohort_accounts, coalesce(t.active_accounts, 0) as active_accounts, st.mrr as starting_mrr,
       coalesce(t.mrr, 0.0) as mrr,
       round(coalesce(t.mrr, 0.0) / nullif(st.mrr, 0), 4) as net_revenue_retention,
       round(coalesce(t.active_accounts, 0) / g.cohort_accounts, 4) as logo_retention
from grid g
left join totals t on t.cohort_month = g.cohort_month and t.month_start = g.month_start
left join totals st on st.cohort_month = g.cohort_month and st.month_start = g.cohort_month
