with used as (
    select account_id, start_date as s, coalesce(end_date, date '9999-12-31') as e
    from crm_subscriptions
    where is_trial = false and account_id is not null and start_date is not null
      and (end_date is null or end_date >= start_date)),
openings as (
    select distinct account_id, s from used u
    where not exists (select 1 from used v
                      where v.account_id = u.account_id and v.s < u.s and v.e >= u.s - 1)),
spans as (
    select o.account_id, o.s, max(u.e) as e, count(*) as n
    from openings o join used u on u.account_id = o.account_id and u.s >= o.s
    where not exists (select 1 from openings p
                      where p.account_id = o.account_id and p.s > o.s and p.s <= u.s)
    group by 1, 2)
select account_id, row_number() over by_start as period_no, s as period_start,
       nullif(e, date '9999-12-31') as period_end, n as subscriptions,
       s - lag(e) over by_start - 1 as gap_days
from spans
window by_start as (partition by account_id order by s)
