SELECT photo, size_bytes, modified_at
FROM photo_files f
WHERE NOT EXISTS (SELECT 1 FROM product_photos WHERE file_name = f.photo)
QUALIFY row_number() OVER (PARTITION BY photo ORDER BY modified_at DESC, size_bytes DESC) = 1
