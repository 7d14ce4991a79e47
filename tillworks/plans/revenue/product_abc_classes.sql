-- Class products as A, B or C by their cumulative share of revenue.
WITH totals AS (
    SELECT product_id,
        sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS revenue_cents
    FROM shop_transactions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(revenue_cents) OVER best AS so_far,
        sum(revenue_cents) OVER () AS total
    FROM totals
    WHERE revenue_cents > 0
    WINDOW best AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, rank_no, so_far / total AS cumulative_share,
    CASE
        WHEN 100 * (so_far - revenue_cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - revenue_cents) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
