-- Every row-level rule violation of the eight catalogue tables, one distinct row each.
SELECT DISTINCT * FROM (
SELECT 'products', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE id IS NULL
UNION ALL SELECT 'products', 'not_null', 'price_rub', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE price_rub IS NULL
UNION ALL SELECT 'products', 'not_null', 'registered_at', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE registered_at IS NULL
UNION ALL SELECT 'products', 'not_null', 'released_at', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE released_at IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'product_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE product_id IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'model', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE model IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'resolution_width_px', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE resolution_width_px IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'resolution_height_px', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE resolution_height_px IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'diagonal_inches', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE diagonal_inches IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'glossy', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE glossy IS NULL
UNION ALL SELECT 'monitors', 'not_null', 'dc_dimming', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE dc_dimming IS NULL
UNION ALL SELECT 'cpus', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE id IS NULL
UNION ALL SELECT 'cpus', 'not_null', 'vendor', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE vendor IS NULL
UNION ALL SELECT 'cpus', 'not_null', 'model', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE model IS NULL
UNION ALL SELECT 'cpus', 'not_null', 'cpubenchmark_pts', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE cpubenchmark_pts IS NULL
UNION ALL SELECT 'gpus', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE id IS NULL
UNION ALL SELECT 'gpus', 'not_null', 'vendor', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE vendor IS NULL
UNION ALL SELECT 'gpus', 'not_null', 'model', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE model IS NULL
UNION ALL SELECT 'gpus', 'not_null', 'furmark_fps', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE furmark_fps IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'product_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE product_id IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'model', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE model IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'monitor_part_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE monitor_part_id IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'cpu_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE cpu_id IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'gpu_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE gpu_id IS NULL
UNION ALL SELECT 'monoblocks', 'not_null', 'ram_gb', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE ram_gb IS NULL
UNION ALL SELECT 'users', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE id IS NULL
UNION ALL SELECT 'users', 'not_null', 'first_name', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE first_name IS NULL
UNION ALL SELECT 'users', 'not_null', 'last_name', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE last_name IS NULL
UNION ALL SELECT 'users', 'not_null', 'email', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE email IS NULL
UNION ALL SELECT 'users', 'not_null', 'registered_at', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE registered_at IS NULL
UNION ALL SELECT 'users', 'not_null', 'password_sha256_hash', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE password_sha256_hash IS NULL
UNION ALL SELECT 'reviews', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE id IS NULL
UNION ALL SELECT 'reviews', 'not_null', 'product_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE product_id IS NULL
UNION ALL SELECT 'reviews', 'not_null', 'user_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE user_id IS NULL
UNION ALL SELECT 'reviews', 'not_null', 'created_at', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE created_at IS NULL
UNION ALL SELECT 'review_revs', 'not_null', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE id IS NULL
UNION ALL SELECT 'review_revs', 'not_null', 'review_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE review_id IS NULL
UNION ALL SELECT 'review_revs', 'not_null', 'content', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE content IS NULL
UNION ALL SELECT 'review_revs', 'not_null', 'modified_at', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE modified_at IS NULL
UNION ALL SELECT 'products', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE id < 0
UNION ALL SELECT 'products', 'range', 'price_rub', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM products WHERE price_rub < 0
UNION ALL SELECT 'monitors', 'range', 'product_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE product_id < 0
UNION ALL SELECT 'monitors', 'range', 'resolution_width_px', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE resolution_width_px < 1
UNION ALL SELECT 'monitors', 'range', 'resolution_height_px', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE resolution_height_px < 1
UNION ALL SELECT 'monitors', 'range', 'diagonal_inches', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monitors WHERE diagonal_inches <= 0
UNION ALL SELECT 'cpus', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE id < 0
UNION ALL SELECT 'cpus', 'range', 'cpubenchmark_pts', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM cpus WHERE cpubenchmark_pts < 0
UNION ALL SELECT 'gpus', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE id < 0
UNION ALL SELECT 'gpus', 'range', 'furmark_fps', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM gpus WHERE furmark_fps < 0
UNION ALL SELECT 'monoblocks', 'range', 'product_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE product_id < 0
UNION ALL SELECT 'monoblocks', 'range', 'monitor_part_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE monitor_part_id < 0
UNION ALL SELECT 'monoblocks', 'range', 'cpu_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE cpu_id < 0
UNION ALL SELECT 'monoblocks', 'range', 'gpu_id', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE gpu_id < 0
UNION ALL SELECT 'monoblocks', 'range', 'ram_gb', CAST(product_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monoblocks WHERE ram_gb <= 0
UNION ALL SELECT 'users', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM users WHERE id < 0
UNION ALL SELECT 'reviews', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE id < 0
UNION ALL SELECT 'reviews', 'range', 'product_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE product_id < 0
UNION ALL SELECT 'reviews', 'range', 'user_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reviews WHERE user_id < 0
UNION ALL SELECT 'review_revs', 'range', 'id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE id < 0
UNION ALL SELECT 'review_revs', 'range', 'review_id', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM review_revs WHERE review_id < 0
UNION ALL SELECT 'cpus', 'enum', 'vendor', CAST(id AS VARCHAR), CAST(vendor AS VARCHAR) FROM cpus WHERE vendor NOT IN ('Intel', 'AMD')
UNION ALL SELECT 'gpus', 'enum', 'vendor', CAST(id AS VARCHAR), CAST(vendor AS VARCHAR) FROM gpus WHERE vendor NOT IN ('AMD', 'Nvidia', 'Intel')
UNION ALL SELECT 'monitors', 'max_length', 'model_line', CAST(product_id AS VARCHAR), CAST(model_line AS VARCHAR) FROM monitors WHERE length(rtrim(model_line, ' ')) > 16
UNION ALL SELECT 'monitors', 'max_length', 'model', CAST(product_id AS VARCHAR), CAST(model AS VARCHAR) FROM monitors WHERE length(rtrim(model, ' ')) > 16
UNION ALL SELECT 'monoblocks', 'max_length', 'model_line', CAST(product_id AS VARCHAR), CAST(model_line AS VARCHAR) FROM monoblocks WHERE length(rtrim(model_line, ' ')) > 16
UNION ALL SELECT 'monoblocks', 'max_length', 'model', CAST(product_id AS VARCHAR), CAST(model AS VARCHAR) FROM monoblocks WHERE length(rtrim(model, ' ')) > 16
UNION ALL SELECT 'gpus', 'max_length', 'model', CAST(id AS VARCHAR), CAST(model AS VARCHAR) FROM gpus WHERE length(rtrim(model, ' ')) > 16
UNION ALL SELECT 'cpus', 'max_length', 'model', CAST(id AS VARCHAR), CAST(model AS VARCHAR) FROM cpus WHERE length(rtrim(model, ' ')) > 32
UNION ALL SELECT 'users', 'max_length', 'first_name', CAST(id AS VARCHAR), CAST(first_name AS VARCHAR) FROM users WHERE length(rtrim(first_name, ' ')) > 32
UNION ALL SELECT 'users', 'max_length', 'last_name', CAST(id AS VARCHAR), CAST(last_name AS VARCHAR) FROM users WHERE length(rtrim(last_name, ' ')) > 32
UNION ALL SELECT 'users', 'max_length', 'email', CAST(id AS VARCHAR), CAST(email AS VARCHAR) FROM users WHERE length(rtrim(email, ' ')) > 128
UNION ALL SELECT 'cpus', 'upper_case', 'model', CAST(id AS VARCHAR), CAST(model AS VARCHAR) FROM cpus WHERE model <> upper(model)
UNION ALL SELECT 'gpus', 'upper_case', 'model', CAST(id AS VARCHAR), CAST(model AS VARCHAR) FROM gpus WHERE model <> upper(model)
) AS v(table_name, rule, column_name, row_key, value)
