SELECT feed, date_trunc('day', max(reading_datetime)) AS mark FROM {{union_feeds}} GROUP BY feed
