-- with: mrr_by_industry, mrr_by_plan
select segment_type, segment_value, month_start, mrr, subscription_count, account_count,
       avg_mrr_per_subscription, enterprise_count, pro_count, basic_count, prior_month_mrr, mrr_change,
       mrr_growth_rate_pct, null::bigint as total_seats, null::double as avg_seats_per_subscription,
       null::double as total_month_mrr, null::double as pct_of_total_mrr, 'mrr_by_industry' as source_relation
from mrr_by_industry
union all
select segment_type, segment_value, month_start, mrr, subscription_count, account_count,
       avg_mrr_per_subscription, null, null, null, prior_month_mrr, mrr_change, mrr_growth_rate_pct,
       total_seats, avg_seats_per_subscription, total_month_mrr, pct_of_total_mrr, 'mrr_by_plan'
from mrr_by_plan
