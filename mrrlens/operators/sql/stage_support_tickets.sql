select ticket_id, account_id,
       coalesce(try_strptime(case when length(submitted_at) = 19 then submitted_at end, '%Y-%m-%d %H:%M:%S'),
                try_strptime(case when length(submitted_at) = 20 then submitted_at end, '%Y-%m-%dT%H:%M:%SZ')) as submitted_at,
       coalesce(try_strptime(case when length(closed_at) = 19 then closed_at end, '%Y-%m-%d %H:%M:%S'),
                try_strptime(case when length(closed_at) = 20 then closed_at end, '%Y-%m-%dT%H:%M:%SZ')) as closed_at,
       resolution_time_hours, priority, first_response_time_minutes, satisfaction_score,
       escalation_flag, subject, body
from crm_support_tickets
