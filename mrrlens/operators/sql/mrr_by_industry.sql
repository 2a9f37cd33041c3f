-- with: subscription_months
with g as (
    select a.industry as segment_value, f.month_start, sum(f.calculated_mrr) as mrr,
           count(distinct f.subscription_id) as subscription_count,
           count(distinct f.account_id) as account_count,
           avg(f.calculated_mrr) as avg_mrr_per_subscription,
           count(distinct case when f.plan_tier = 'Enterprise' then f.subscription_id end) as enterprise_count,
           count(distinct case when f.plan_tier = 'Pro' then f.subscription_id end) as pro_count,
           count(distinct case when f.plan_tier = 'Basic' then f.subscription_id end) as basic_count
    from subscription_months f left join crm_accounts a on a.account_id = f.account_id
    where f.is_trial = false
    group by a.industry, f.month_start
)
select 'Customer Industry' as segment_type, segment_value, month_start, mrr, subscription_count,
       account_count, avg_mrr_per_subscription, enterprise_count, pro_count, basic_count,
       prior_month_mrr, mrr - prior_month_mrr as mrr_change,
       round((mrr - prior_month_mrr) / nullif(prior_month_mrr, 0) * 100, 2) as mrr_growth_rate_pct
from (select *, lag(mrr) over (partition by segment_value order by month_start) as prior_month_mrr from g)
