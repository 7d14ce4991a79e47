-- Export the article catalogue as JSON arrays, and return what the files hold.
SELECT article_id, category, supplier_name FROM trade_articles
