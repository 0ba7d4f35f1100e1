-- uses: seat_images
SELECT * EXCLUDE (arrival) FROM seat_images WHERE op <> 'S'
