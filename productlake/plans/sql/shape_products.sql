-- Product records in the product table's types and widths.
SELECT scrape_id, item_id, left(item_name, 200) AS item_name, left(item_url, 200) AS item_url,
    coalesce(path[3].id, path[2].id, path[1].id) AS granular_cat_id,
    description AS item_description, left(brand, 50) AS item_brand,
    CASE WHEN rating SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN try_cast(rating AS FLOAT) END AS item_rating,
    CASE WHEN customer_reviews_count SIMILAR TO '[0-9]+' THEN try_cast(customer_reviews_count AS INT) END AS
        customer_reviews_count,
    CASE WHEN customer_answer_count SIMILAR TO '[0-9]+' THEN try_cast(customer_answer_count AS INT) END AS
        customer_answer_count
FROM product_records
