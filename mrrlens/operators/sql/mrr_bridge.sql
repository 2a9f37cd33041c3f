-- with: subscription_months
with am as (
    select account_id, month_start, sum(calculated_mrr) as mrr
    from subscription_months where is_trial = false and account_id is not null
    group by account_id, month_start
),
firsts as (select account_id, min(month_start) as first_month from am where mrr > 0 group by account_id),
keys as (
    select account_id, month_start from am
    union
    select account_id, (month_start + interval 1 month)::date from am
    where (month_start + interval 1 month)::date <= (select max(month_start) from subscription_months)
),
g as (
    select k.account_id, k.month_start, coalesce(c.mrr, 0.0) as cur, coalesce(p.mrr, 0.0) as prev, f.first_month
    from keys k
    left join am c on c.account_id = k.account_id and c.month_start = k.month_start
    left join am p on p.account_id = k.account_id and p.month_start = (k.month_start - interval 1 month)::date
    left join firsts f on f.account_id = k.account_id
)
select month_start, sum(prev) as starting_mrr,
       sum(case when prev <= 0 and cur > 0 and month_start = first_month then cur else 0 end) as new_mrr,
       sum(case when prev > 0 and cur > prev then cur - prev else 0 end) as expansion_mrr,
       sum(case when cur > 0 and cur < prev then prev - cur else 0 end) as contraction_mrr,
       sum(case when prev > 0 and cur <= 0 then prev else 0 end) as churned_mrr,
       sum(case when prev <= 0 and cur > 0 and month_start > first_month then cur else 0 end) as reactivation_mrr,
       sum(cur) as ending_mrr, sum(cur) - sum(prev) as net_mrr_change,
       count(case when prev <= 0 and cur > 0 and month_start = first_month then 1 end) as accounts_new,
       count(case when prev > 0 and cur > prev then 1 end) as accounts_expanded,
       count(case when cur > 0 and cur < prev then 1 end) as accounts_contracted,
       count(case when prev > 0 and cur <= 0 then 1 end) as accounts_churned,
       count(case when prev <= 0 and cur > 0 and month_start > first_month then 1 end) as accounts_reactivated
from g group by month_start
