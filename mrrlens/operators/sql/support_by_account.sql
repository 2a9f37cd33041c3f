-- with: stage_support_tickets
with t as (
    select *, date '2024-12-31' - submitted_at::date as age from stage_support_tickets
)
select account_id, count(distinct ticket_id) as total_tickets,
       min(submitted_at) as first_ticket_date, max(submitted_at) as last_ticket_date,
       count(distinct case when satisfaction_score is not null then ticket_id end) as tickets_with_satisfaction,
       avg(satisfaction_score) as avg_satisfaction_score, min(satisfaction_score) as min_satisfaction_score,
       count(distinct case when satisfaction_score <= 3 then ticket_id end) as low_satisfaction_count,
       count(distinct case when satisfaction_score <= 2 then ticket_id end) as very_low_satisfaction_count,
       avg(case when age <= 30 then satisfaction_score end) as satisfaction_last_30d,
       avg(case when age <= 90 then satisfaction_score end) as satisfaction_last_90d,
       avg(first_response_time_minutes) as avg_first_response_minutes,
       max(first_response_time_minutes) as max_first_response_minutes,
       avg(resolution_time_hours) as avg_resolution_hours, max(resolution_time_hours) as max_resolution_hours,
       count(distinct case when escalation_flag then ticket_id end) as escalated_tickets,
       count(distinct case when priority = 'high' then ticket_id end) as high_priority_tickets,
       count(distinct case when age <= 30 then ticket_id end) as tickets_last_30d,
       count(distinct case when age <= 90 then ticket_id end) as tickets_last_90d
from t group by account_id
