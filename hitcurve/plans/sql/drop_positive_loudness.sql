-- uses: quiet_rows
SELECT entry_id, song_id,
       (loudness - low) / if(high > low, high - low, 1) AS loudness_normalized,
       if(instrumentalness > 0, 1, 0) AS instrumentalness_binary
FROM (SELECT *, min(loudness) OVER () AS low, max(loudness) OVER () AS high FROM quiet_rows)
