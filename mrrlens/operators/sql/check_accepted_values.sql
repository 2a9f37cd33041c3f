-- with: customer_churn_analysis
select latest_churn_reason as value_field, count(*) as n_records
from customer_churn_analysis
where customer_churn_flag = true and latest_churn_reason is not null
  and latest_churn_reason not in ('budget', 'competitor', 'features', 'support', 'unknown', 'pricing')
group by latest_churn_reason
