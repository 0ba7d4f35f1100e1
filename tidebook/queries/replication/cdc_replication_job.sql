-- uses: seat_images
SELECT * EXCLUDE (op, deleted_ts, arrival)
FROM seat_images
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, arrival DESC) = 1 AND op <> 'D'
