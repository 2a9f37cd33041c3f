-- with: stage_support_tickets
select d.day::date as date_day,
       count(*) filter (where t.opened = d.day) as opened_tickets,
       count(*) filter (where t.closed = d.day) as closed_tickets,
       count(*) filter (where t.opened <= d.day and (t.closed is null or t.closed > d.day)) as open_tickets,
       avg(date_diff('day', t.opened, d.day::date))
           filter (where t.opened <= d.day and (t.closed is null or t.closed > d.day)) as avg_open_days
from generate_series(date '2023-01-01', date '2024-12-31', interval 1 day) as d(day)
left join (select submitted_at::date as opened,
                  case when closed_at is not null then greatest(submitted_at::date, closed_at::date) end as closed
           from stage_support_tickets where submitted_at is not null) t on t.opened <= d.day
group by 1
