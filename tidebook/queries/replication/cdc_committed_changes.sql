-- uses: described_changes
SELECT * EXCLUDE (texts, is_whole) FROM described_changes
