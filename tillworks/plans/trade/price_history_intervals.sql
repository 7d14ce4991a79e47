-- Turn the price list's entries into non-overlapping validity periods.
WITH daily AS (
    SELECT article_id, valid_from::DATE AS day, last(price ORDER BY entry_no) AS price
    FROM trade_prices
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM daily
    WINDOW timeline AS (PARTITION BY article_id ORDER BY day)
    QUALIFY row_number() OVER timeline = 1 OR price IS DISTINCT FROM lag(price) OVER timeline
)
SELECT article_id, day AS first_day, lead(day) OVER (PARTITION BY article_id ORDER BY day) AS next_day, price
FROM starts
