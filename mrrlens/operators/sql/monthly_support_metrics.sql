-- with: stage_support_tickets
select date_trunc('month', submitted_at)::date as ticket_month,
       count(distinct ticket_id) as total_tickets, count(distinct account_id) as accounts_with_tickets,
       count(distinct case when satisfaction_score is not null then ticket_id end) as tickets_with_satisfaction,
       round(avg(satisfaction_score), 2) as avg_satisfaction_score,
       count(distinct case when satisfaction_score <= 3 then ticket_id end) as low_satisfaction_tickets,
       count(distinct case when satisfaction_score <= 3 then account_id end) as accounts_with_low_satisfaction,
       count(distinct case when satisfaction_score >= 4 then ticket_id end) as high_satisfaction_tickets,
       round(avg(first_response_time_minutes), 2) as avg_first_response_minutes,
       avg(resolution_time_hours) as avg_resolution_hours,
       count(distinct case when escalation_flag then ticket_id end) as escalated_tickets,
       count(distinct case when escalation_flag then account_id end) as accounts_with_escalations,
       count(distinct case when priority = 'high' then ticket_id end) as high_priority_tickets
from stage_support_tickets group by 1
