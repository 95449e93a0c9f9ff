SELECT product_id, count(*) AS review_count, avg(rating) AS avg_rating,
    count(*) FILTER (rating <= 2) AS low_ratings, max(created_at) AS last_review_at
FROM (
    SELECT DISTINCT ON (review_id) *
    FROM product_reviews
    ORDER BY created_at DESC, rating DESC NULLS LAST, product_id DESC NULLS LAST
)
WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY 1
