-- with: subscription_months
with paid as (select * from subscription_months where not is_trial),
numbered as (
    select month_start, plan_tier, row_number() over (partition by plan_tier order by month_start) as place,
           sum(calculated_mrr) as mrr, avg(calculated_mrr) as mean_mrr, sum(seats) as seats, round(avg(seats), 1) as mean_seats,
           count(distinct account_id) as accounts, count(distinct subscription_id) as subscriptions
    from paid group by plan_tier, month_start
),
compared as (
    select own.*, before.mrr as before_mrr, (select sum(calculated_mrr) from paid where paid.month_start = own.month_start) as month_mrr
    from numbered own left join numbered before
      on before.plan_tier is not distinct from own.plan_tier and before.place + 1 = own.place
)
select 'Subscription Plan' as segment_type, plan_tier as segment_value, month_start, mrr, subscriptions as subscription_count,
       accounts as account_count, mean_mrr as avg_mrr_per_subscription, seats as total_seats,
       mean_seats as avg_seats_per_subscription, month_mrr as total_month_mrr,
       case when month_mrr <> 0 then round(100 * (mrr / month_mrr), 2) end as pct_of_total_mrr,
       before_mrr as prior_month_mrr, mrr - before_mrr as mrr_change,
       case when before_mrr <> 0 then round((mrr - before_mrr) / before_mrr * 100, 2) end as mrr_growth_rate_pct
from compared
