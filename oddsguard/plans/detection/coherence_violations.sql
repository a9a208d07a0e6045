-- uses: incoherent_series
SELECT count(*) AS violations FROM incoherent_series
