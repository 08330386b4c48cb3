"""Reference SQL for DuckDB over the same Parquet tables, one statement per report.

Each statement computes a report's answer straight from the tables (registered as
views named ``queue_messages``, ``raw_snapshot`` and ``flat_snapshot``), sharing no
code with the Spark jobs, so the tests can compare the two.  Days and times are taken
in UTC whatever the DuckDB session time zone.
"""

from __future__ import annotations

# Flat row id: SHA-256 of message id, '::' and item id, with a marker for no item id.
_FLAT_ID = "sha256(message_id || '::' || coalesce({item_id}, '__no_item__'))"

_ITEMS = """
    SELECT message_id, received_at, body, s - 1 AS item_pos, body.items[s] AS item
    FROM (SELECT message_id, received_at, body, generate_subscripts(body.items, 1) AS s FROM raw_snapshot)
"""

_PARAMS = f"""
    SELECT message_id, item_pos, t - 1 AS param_pos, item.item_id AS item_id,
           item.item_params[t] AS p
    FROM (SELECT *, generate_subscripts(item.item_params, 1) AS t FROM ({_ITEMS}) WHERE item IS NOT NULL)
"""

ORACLE_SQL = {
    "stamp_received_at": """
        SELECT DISTINCT message_id, received_at,
               strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS received_at_text
        FROM queue_messages
    """,
    "redelivery_summary": """
        SELECT message_id, count(*) AS deliveries, count(DISTINCT body) AS bodies,
               min(received_at) AS first_received_at, max(received_at) AS last_received_at,
               max(receive_count) AS max_receive_count
        FROM queue_messages GROUP BY message_id
    """,
    "delivery_latency_by_day": """
        SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS deliveries,
               avg((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS mean_latency_s,
               max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_latency_s
        FROM queue_messages GROUP BY 1
    """,
    "top_message_groups": """
        SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, group_id ASC NULLS LAST) AS INTEGER) AS rank,
               group_id, deliveries, messages, share
        FROM (SELECT group_id, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
                     count(*) / (SELECT count(*) FROM queue_messages) AS share
              FROM queue_messages GROUP BY group_id)
        ORDER BY deliveries DESC, group_id ASC NULLS LAST LIMIT 20
    """,
    "exact_duplicate_deliveries": """
        SELECT message_id, received_at, sha256(body) AS body_sha256, count(*) AS copies
        FROM queue_messages
        GROUP BY message_id, received_at, body, sent_at, receive_count, group_id
        HAVING count(*) >= 2
    """,
    "new_message_ids": """
        SELECT message_id, min(received_at) AS first_received_at, count(*) AS deliveries
        FROM queue_messages
        WHERE message_id NOT IN (SELECT message_id FROM raw_snapshot)
        GROUP BY message_id
    """,
    "count_new_message_ids": """
        SELECT count(DISTINCT message_id) AS queued_ids,
               count(DISTINCT message_id) FILTER (WHERE message_id NOT IN (SELECT message_id FROM raw_snapshot)) AS new_ids
        FROM queue_messages
    """,
    "new_messages_per_day": """
        SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS new_ids
        FROM (SELECT message_id, min(received_at) AS first_at FROM queue_messages
              WHERE message_id NOT IN (SELECT message_id FROM raw_snapshot) GROUP BY message_id)
        GROUP BY 1
    """,
    "stale_copies_ignored": """
        SELECT q.message_id, q.queue_latest, r.received_at AS stored_received_at
        FROM (SELECT message_id, max(received_at) AS queue_latest FROM queue_messages GROUP BY message_id) q
        JOIN raw_snapshot r USING (message_id)
        WHERE q.queue_latest < CAST(r.received_at AS TIMESTAMPTZ)
    """,
    "conflicting_versions": """
        WITH per_body AS (
            SELECT message_id, body, max(received_at) AS body_latest FROM queue_messages GROUP BY 1, 2
        ), marked AS (
            SELECT *, body_latest = max(body_latest) OVER (PARTITION BY message_id) AS at_latest FROM per_body
        )
        SELECT message_id, count(*) AS versions, count(*) FILTER (WHERE at_latest) >= 2 AS tied_latest
        FROM marked GROUP BY message_id HAVING count(*) >= 2
    """,
    "read_message_batches": """
        SELECT message_id, received_at,
               CAST((row_number() OVER (ORDER BY received_at, message_id, body) - 1) // 10 AS BIGINT) AS batch_no
        FROM queue_messages
    """,
    "project_event": """
        SELECT message_id, received_at, body.event_timestamp, body.user_id, body.event_name,
               body.platform, body.replay_timestamp,
               CAST(len(body.items) AS INTEGER) AS item_count
        FROM raw_snapshot
    """,
    "explode_items": f"""
        SELECT message_id, CAST(item_pos AS INTEGER) AS item_pos, item.item_id AS item_id FROM ({_ITEMS})
        UNION ALL
        SELECT message_id, NULL, NULL FROM raw_snapshot WHERE coalesce(len(body.items), 0) = 0
    """,
    "surrogate_key": f"""
        SELECT DISTINCT message_id, item_id, {_FLAT_ID.format(item_id='item_id')} AS id
        FROM (SELECT message_id, item.item_id AS item_id FROM ({_ITEMS})
              UNION ALL
              SELECT message_id, NULL FROM raw_snapshot WHERE coalesce(len(body.items), 0) = 0)
    """,
    "duplicate_item_ids": f"""
        SELECT message_id, {_FLAT_ID.format(item_id='item_id')} AS id, item_id,
               count(*) AS positions, CAST(min(item_pos) AS INTEGER) AS first_pos
        FROM (SELECT message_id, item_pos, item.item_id AS item_id FROM ({_ITEMS}))
        GROUP BY message_id, item_id HAVING count(*) >= 2
    """,
    "items_per_message": """
        SELECT CAST(coalesce(len(body.items), 0) AS INTEGER) AS n_items, count(*) AS messages
        FROM raw_snapshot GROUP BY 1
    """,
    "explode_params": f"""
        SELECT {_FLAT_ID.format(item_id='item_id')} AS id, message_id,
               CAST(item_pos AS INTEGER) AS item_pos, CAST(param_pos AS INTEGER) AS param_pos,
               p.key AS key,
               coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
                        CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR)) AS value
        FROM ({_PARAMS})
    """,
    "param_key_inventory": f"""
        SELECT p.key AS key, count(*) AS params,
               count(DISTINCT {_FLAT_ID.format(item_id='item_id')}) AS ids,
               count(p.value.string_value) AS string_n, count(p.value.int_value) AS int_n,
               count(p.value.float_value) AS float_n, count(p.value.double_value) AS double_n,
               count(*) FILTER (WHERE coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
                   CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR)) IS NULL) AS empty_n,
               count(*) FILTER (WHERE (p.value.string_value IS NOT NULL)::INT + (p.value.int_value IS NOT NULL)::INT
                   + (p.value.float_value IS NOT NULL)::INT + (p.value.double_value IS NOT NULL)::INT >= 2) AS multi_n
        FROM ({_PARAMS}) GROUP BY p.key
    """,
    "count_by_event_name": """
        SELECT event_name, count(*) AS item_rows FROM flat_snapshot GROUP BY event_name
    """,
    "top_event_names": """
        SELECT CAST(row_number() OVER (ORDER BY item_rows DESC, event_name ASC NULLS LAST) AS INTEGER) AS rank,
               event_name, item_rows
        FROM (SELECT event_name, count(*) AS item_rows FROM flat_snapshot GROUP BY event_name)
        ORDER BY item_rows DESC, event_name ASC NULLS LAST LIMIT 100
    """,
    "count_by_platform": """
        SELECT platform, count(*) AS item_rows, count(DISTINCT message_id) AS messages
        FROM flat_snapshot GROUP BY platform
    """,
    "flat_rows_per_user": """
        SELECT user_id, count(*) AS item_rows, count(DISTINCT message_id) AS messages,
               count(DISTINCT message_id) FILTER (WHERE event_name = 'purchase') AS purchases
        FROM flat_snapshot GROUP BY user_id
    """,
    "purchase_revenue_by_category": """
        SELECT item_category, sum(item_revenue) AS revenue, sum(item_revenue_in_usd) AS revenue_usd,
               sum(quantity) AS units, count(*) AS item_rows
        FROM flat_snapshot WHERE event_name = 'purchase' GROUP BY item_category
    """,
    "purchase_funnel": """
        WITH e AS (SELECT body.user_id AS u, body.event_name AS n, body.event_timestamp AS t FROM raw_snapshot
                   WHERE body.user_id IS NOT NULL AND body.event_timestamp IS NOT NULL),
             v AS (SELECT u, min(t) AS t FROM e WHERE n = 'view_item' GROUP BY u),
             c AS (SELECT e.u, min(e.t) AS t FROM e JOIN v ON e.u = v.u AND e.t >= v.t
                   WHERE n = 'add_to_cart' GROUP BY e.u),
             k AS (SELECT e.u, min(e.t) AS t FROM e JOIN c ON e.u = c.u AND e.t >= c.t
                   WHERE n = 'begin_checkout' GROUP BY e.u),
             b AS (SELECT DISTINCT e.u FROM e JOIN k ON e.u = k.u AND e.t >= k.t WHERE n = 'purchase')
        SELECT CAST(make_timestamp(v.t) AS DATE) AS day, count(*) AS viewers, count(c.u) AS carts,
               count(k.u) AS checkouts, count(b.u) AS buyers
        FROM v LEFT JOIN c ON v.u = c.u LEFT JOIN k ON v.u = k.u LEFT JOIN b ON v.u = b.u GROUP BY 1
    """,
    "user_sessions": """
        WITH e AS (SELECT body.user_id AS user_id, body.event_timestamp AS t, body.event_name = 'purchase' AS bought,
                          list_sum([x.item_revenue_in_usd FOR x IN body.items]) AS revenue
                   FROM raw_snapshot WHERE body.user_id IS NOT NULL AND body.event_timestamp IS NOT NULL),
             g AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000 AS opens FROM e),
             s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g)
        SELECT user_id, min(t) AS started_us, max(t) AS ended_us, count(*) AS events,
               count(*) FILTER (WHERE bought) AS purchases, sum(revenue) FILTER (WHERE bought) AS revenue_usd
        FROM s GROUP BY user_id, session
    """,
    "items_bought_together": f"""
        WITH b AS (SELECT DISTINCT message_id, item.item_id AS i FROM ({_ITEMS})
                   WHERE body.event_name = 'purchase' AND item.item_id IS NOT NULL),
             n AS (SELECT i, count(*) AS n FROM b GROUP BY i)
        SELECT x.i AS item_a, y.i AS item_b, count(*) AS together,
               any_value(nx.n) AS a_purchases, any_value(ny.n) AS b_purchases
        FROM b x JOIN b y ON x.message_id = y.message_id AND x.i < y.i
        JOIN n nx ON nx.i = x.i JOIN n ny ON ny.i = y.i GROUP BY x.i, y.i
    """,
    "revenue_by_item_list": f"""
        WITH e AS (SELECT body.user_id AS u, body.event_timestamp AS t, body.event_name AS n, item
                   FROM ({_ITEMS}) WHERE item IS NOT NULL),
             l AS (SELECT u, item.item_id AS i, t, min(item.item_list_id) AS list FROM e
                   WHERE n IN ('view_item_list', 'select_item') AND item.item_list_id IS NOT NULL GROUP BY ALL),
             p AS (SELECT item, (SELECT arg_max(list, l.t) FROM l WHERE l.u = e.u AND l.i = e.item.item_id AND l.t < e.t)
                          AS list FROM e WHERE n = 'purchase')
        SELECT list AS item_list_id, count(*) AS items, sum(item.quantity) AS units,
               sum(item.item_revenue_in_usd) AS revenue_usd
        FROM p GROUP BY list
    """,
}
