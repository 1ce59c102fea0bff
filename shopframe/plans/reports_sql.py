"""Reference SQL (DuckDB dialect) for the revenue reports, used to test the Spark plans.

Tables are registered as views under their source names. Shop collation is
written ``lower(strip_accents(x))``; money stays exact decimal.
"""

_LINES = """
with period_orders as (
    select id as order_id, customer_id, paid_at from store_orders
    where lower(strip_accents(payment_status)) = 'paid'
      and paid_at >= timestamptz '2026-05-01 00:00:00+00' and paid_at < timestamptz '2026-06-01 00:00:00+00'
),
lines as (
    select i.id as line_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.paid_at,
           try_cast(round(cast(i.quantity as decimal(10,0)) * i.unit_price
                 * (100 - coalesce(i.discount_percent, 0)) * 0.01, 2) as decimal(12,2)) as line_total
    from store_order_items i join period_orders o using (order_id)
),
qualifying as (
    select l.*, p.title from lines l join store_products p on p.id = l.product_id
    where lower(strip_accents(p.category)) in ('electronics', 'digital')
),
accepted as (
    select order_id, count(distinct id) as accepted from store_order_events
    where lower(strip_accents(event_type)) in ('paid', 'access_granted') group by order_id
),
report_lines as (
    select q.*, a.accepted from qualifying q join accepted a using (order_id)
)
"""

CUSTOMER_PERIOD_REVENUE_SQL = _LINES + """
select customer_id, count(distinct order_id)::bigint as orders_count, sum(quantity)::bigint as items_count,
       sum(line_total)::decimal(22,2) as revenue, count(distinct product_id)::bigint as products_count,
       max(paid_at) as last_paid_at
from qualifying group by customer_id
"""

TOP_PRODUCT_PER_CUSTOMER_SQL = _LINES + """
select customer_id, product_id, title, line_total from (
    select *, row_number() over (partition by customer_id
                                 order by line_total desc nulls last, product_id) as rn
    from qualifying) where rn = 1
"""

ACCEPTED_EVENTS_PER_CUSTOMER_SQL = _LINES + """
select o.customer_id, count(*)::bigint as period_orders, coalesce(sum(a.accepted), 0)::bigint as accepted_events
from period_orders o left join accepted a using (order_id) group by o.customer_id
"""

TOP_LINE_PER_CUSTOMER_SQL = _LINES + """
select customer_id, rn::int as rank, order_id, product_id, title, line_total from (
    select *, row_number() over (partition by customer_id
                                 order by line_total desc nulls last, product_id, line_id) as rn
    from report_lines) where rn <= 1
"""

REVENUE_THRESHOLD_SQL = _LINES + """
, per_customer as (select customer_id, sum(line_total) as revenue from lines group by customer_id),
basis as (
    select count(*) as customers, count(revenue) as n, sum(cast(revenue * 100 as hugeint)) as cents
    from per_customer
),
mean as (
    -- the mean in millionths, rounded half away from zero with integer arithmetic
    select customers, n,
           case when n = 0 then null
                else sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) end as micros
    from basis
)
select customers::bigint as customers,
       (micros::decimal(38,0) / 1000000)::decimal(38,6) as average_revenue,
       ((sign(micros) * ((abs(micros) * 7 * 2 + 10) // 20))::decimal(38,0) / 1000000)::decimal(38,6) as threshold
from mean
"""

REVENUE_REPORT_SQL = _LINES + """
, mean_basis as (
    select sum(r) as total, count(r) as n from (select sum(line_total) as r from lines group by customer_id)
),
figures as (
    select customer_id, count(distinct order_id)::bigint as orders_count, sum(quantity)::bigint as items_count,
           sum(line_total) as revenue, max(paid_at) as last_paid_at
    from report_lines group by customer_id
),
top as (
    select customer_id, title as top_product from (
        select *, row_number() over (partition by customer_id order by line_total desc nulls last, product_id) rn
        from qualifying) where rn = 1
),
events as (
    select o.customer_id, coalesce(sum(a.accepted), 0)::bigint as accepted_events_count
    from period_orders o left join accepted a using (order_id) group by o.customer_id
)
select f.customer_id, c.full_name, c.email, f.orders_count, f.items_count, f.revenue::decimal(22,2) as revenue,
       f.last_paid_at, t.top_product, e.accepted_events_count
from figures f cross join mean_basis m
join store_customers c on c.id = f.customer_id
left join top t using (customer_id) left join events e using (customer_id)
where c.is_active and c.rating >= 3 and f.revenue * m.n >= m.total * 0.7
order by f.revenue desc, f.last_paid_at desc, f.customer_id
limit 10
"""

REVENUE_REPORT_CTE_SQL = _LINES + """
, figures as (
    select customer_id, count(distinct order_id)::bigint as orders_count, sum(quantity)::bigint as items_count,
           sum(line_total) as revenue, max(paid_at) as last_paid_at, sum(accepted)::bigint as accepted_events_count
    from report_lines group by customer_id
),
mean_basis as (select sum(revenue) as total, count(revenue) as n from figures),
top as (
    select customer_id, title as top_product from (
        select *, row_number() over (partition by customer_id order by line_total desc nulls last, product_id) rn
        from report_lines) where rn = 1
)
select f.customer_id, c.full_name, c.email, f.orders_count, f.items_count, f.revenue::decimal(22,2) as revenue,
       f.last_paid_at, t.top_product, f.accepted_events_count
from figures f cross join mean_basis m
join store_customers c on c.id = f.customer_id
left join top t using (customer_id)
where c.is_active and c.rating >= 3 and f.revenue * m.n >= m.total * 0.7
order by f.revenue desc, f.last_paid_at desc, f.customer_id
limit 10
"""

REVENUE_BY_CATEGORY_MONTH_SQL = """
with paid as (
    select id as order_id, date_trunc('month', paid_at at time zone 'UTC') as month from store_orders
    where paid_at is not null and lower(strip_accents(payment_status)) = 'paid'
)
select lower(trim(p.category)) as category, paid.month, count(distinct i.order_id)::bigint as orders,
       sum(i.quantity)::bigint as units,
       sum(try_cast(round(cast(i.quantity as decimal(10,0)) * i.unit_price
                 * (100 - coalesce(i.discount_percent, 0)) * 0.01, 2) as decimal(12,2)))::decimal(22,2) as revenue
from store_order_items i join paid using (order_id) join store_products p on p.id = i.product_id
group by 1, 2
"""

ORDER_STATUS_SUMMARY_SQL = """
select case when lower(strip_accents(status)) in ('new','paid','packed','shipped','completed','cancelled')
            then lower(strip_accents(status)) else status end as status,
       case when lower(strip_accents(payment_status)) in ('waiting','paid','refunded')
            then lower(strip_accents(payment_status)) else payment_status end as payment_status,
       count(*)::bigint as orders, sum(total_amount)::decimal(22,2) as total_amount,
       count(paid_at)::bigint as with_paid_at
from store_orders group by 1, 2
"""

CUSTOMER_RETENTION_SQL = """
with paid as (
    select customer_id, total_amount, date_trunc('month', paid_at at time zone 'UTC')::date as month from store_orders
    where paid_at is not null and lower(strip_accents(payment_status)) = 'paid'
),
placed as (select *, min(month) over (partition by customer_id) as first_month from paid),
sizes as (select first_month, count(distinct customer_id) as group_size from placed group by 1)
select first_month, date_diff('month', first_month, month)::int as months_later, group_size,
       count(distinct customer_id) as customers_count, count(distinct customer_id) / group_size as share,
       sum(total_amount)::decimal(22,2) as revenue
from placed join sizes using (first_month) group by 1, 2, 3
"""
