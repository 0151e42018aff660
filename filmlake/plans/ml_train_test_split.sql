-- Reference SQL (DuckDB) for ml_train_test_split: md5 order of '42:<movie_id>'.
-- uses: ml_training_set
WITH r AS (
  SELECT movie_id, row_number() OVER (ORDER BY md5('42:' || movie_id::VARCHAR), movie_id) AS split_rank,
         count(*) OVER () AS n
  FROM ml_training_set WHERE release_year IS NOT NULL
)
SELECT movie_id, split_rank <= (n + 4) // 5 AS is_test, split_rank::BIGINT AS split_rank FROM r
