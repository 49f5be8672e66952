SELECT article, discount, photo, coalesce(discount > 15, false) AS deep_discount,
    NOT EXISTS (SELECT 1 FROM photo_files f WHERE f.photo = file_name) AS photo_missing
FROM product_photos
