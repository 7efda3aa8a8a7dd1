"""DuckDB SQL that states some job results independently, over views named like the tables.

Each statement is written from the job's definition, not from its Spark code, and tests
compare the job's rows with the statement's rows.
"""

from __future__ import annotations

# Store and product ids used by the facts but absent from the snapshots.
FOREIGN_KEY_AUDIT_SQL = """
with ids as (
  select 'sales' as fact, 'store' as key_type, nullif(trim(store_id), '') as id from pos_lines
  union all select 'sales', 'product', nullif(trim(product_id), '') from pos_lines
  union all select 'returns', 'store', nullif(trim(store_id), '') from pos_returns
  union all select 'returns', 'product', nullif(trim(product_id), '') from pos_returns
)
select fact, key_type, id, count(*) as rows from ids
where id is not null
  and ((key_type = 'store' and id not in (select trim(store_id) from store_master where store_id is not null))
    or (key_type = 'product' and id not in (select trim(product_id) from product_master where product_id is not null)))
group by fact, key_type, id
"""

# Cards held by two or more distinct customers.
LOYALTY_CARD_AUDIT_SQL = """
select card as loyalty_card_id, count(*) as customers, list_sort(list(cid)) as customer_ids
from (select distinct nullif(trim(loyalty_card_id), '') as card, nullif(trim(customer_id), '') as cid
      from customer_master) t
where card is not null and cid is not null
group by card having count(*) > 1
"""

# Landed rows per batch.
BATCH_MANIFEST_SQL = """
select trim(batch_id) as batch_id, count(*) as rows,
  count(*) filter (where try_cast(trim(ingestion_date) as date) > try_cast(trim(order_date) as date)) as late_rows,
  count(distinct nullif(trim(basket_id), '')) as baskets,
  count(distinct _source_file_name) as files,
  min(try_cast(trim(ingestion_date) as date)) as first_ingestion_date,
  max(try_cast(trim(ingestion_date) as date)) as last_ingestion_date
from pos_lines group by 1
"""

# Till quality-flag classes against their target shares.
QUALITY_FLAG_MIX_AUDIT_SQL = """
with cls as (
  select case when coalesce(data_quality_flag, '') like '%ERR:%' then 'ERR'
              when coalesce(data_quality_flag, '') like '%WARN:%' then 'WARN'
              when coalesce(data_quality_flag, '') like '%INFO:%' then 'INFO' else 'OK' end as flag_class
  from pos_lines),
t(flag_class, target_pct) as (values ('OK', 97.2), ('WARN', 1.5), ('ERR', 0.9), ('INFO', 0.4)),
c as (select flag_class, count(*) as rows from cls group by 1),
n as (select count(*) as total from pos_lines)
select t.flag_class, coalesce(c.rows, 0)::bigint as rows,
  round(coalesce(c.rows, 0) * 100.0 / n.total, 2)::decimal(10,2) as share_pct,
  t.target_pct::decimal(10,2) as target_pct,
  abs(round(coalesce(c.rows, 0) * 100.0 / n.total, 2) - t.target_pct) <= 0.75 as within_target
from t cross join n left join c using (flag_class)
"""

# Share of baskets with a line lacking a customer, against the 10% target.
WALK_IN_RATE_AUDIT_SQL = """
with b as (
  select nullif(trim(basket_id), '') as basket_id, bool_or(nullif(trim(customer_id), '') is null) as walk_in
  from pos_lines where nullif(trim(basket_id), '') is not null group by 1)
select count(*) as baskets, count(*) filter (where walk_in) as walk_in_baskets,
  round(count(*) filter (where walk_in) * 100 / nullif(count(*), 0)::decimal(20,4), 2)::decimal(10,2) as walk_in_pct,
  abs(round(count(*) filter (where walk_in) * 100 / nullif(count(*), 0)::decimal(20,4), 2) - 10) <= 2 as within_target
from b
"""

# Pairs of batches whose inclusive ingestion periods share at least one day.
BATCH_PERIOD_OVERLAP_SQL = """
with p as (
  select nullif(trim(batch_id), '') as b, min(try_cast(trim(ingestion_date) as date)) as s,
         max(try_cast(trim(ingestion_date) as date)) as e
  from pos_lines
  where nullif(trim(batch_id), '') is not null and try_cast(trim(ingestion_date) as date) is not null
  group by 1)
select x.b as batch_a, y.b as batch_b, (least(x.e, y.e) - greatest(x.s, y.s) + 1)::int as overlap_days
from p x join p y on x.b < y.b and x.s <= y.e and y.s <= x.e
"""

# Rows flagged as till retries whose record hash has no other row.
RETRY_PARTNER_AUDIT_SQL = """
with r as (
  select transaction_id, basket_id, lower(trim(record_hash)) as h,
         try_cast(trim(ingestion_date) as date) as ingestion_date,
         coalesce(data_quality_flag, '') like '%INFO:DUPLICATE_TXN%' as flagged
  from pos_lines),
n as (select h, count(*) as c from r where h is not null group by h)
select r.transaction_id, r.basket_id, r.h as record_hash, r.ingestion_date
from r left join n on r.h = n.h
where flagged and coalesce(n.c, 0) <= 1
"""

ORACLE_SQL = {
    "walk_in_rate_audit": WALK_IN_RATE_AUDIT_SQL,
    "batch_period_overlap": BATCH_PERIOD_OVERLAP_SQL,
    "retry_partner_audit": RETRY_PARTNER_AUDIT_SQL,
    "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
    "loyalty_card_audit": LOYALTY_CARD_AUDIT_SQL,
    "batch_manifest": BATCH_MANIFEST_SQL,
    "quality_flag_mix_audit": QUALITY_FLAG_MIX_AUDIT_SQL,
}
