SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, unfollows DESC, npub) AS row_position, * FROM unfollows_daily
