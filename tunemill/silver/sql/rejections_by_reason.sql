-- A reason names the first column that fails its test. Plays have their own two reasons.
WITH records AS (SELECT * FROM {{landed_records}}), tests(table_name, passed) AS (
    SELECT 'ad_impressions', MAP {'impression_id': impression_id > 0, 'ad_id': ad_id > 0,
        'user_id': user_id > 0, 'shown_at': shown_at IS NOT NULL}
    FROM ad_impressions
    UNION ALL SELECT 'likes', MAP {'like_id': like_id > 0, 'user_id': user_id > 0,
        'song_id': song_id > 0, 'liked_at': liked_at IS NOT NULL}
    FROM likes
    UNION ALL SELECT 'payments', MAP {'payment_id': payment_id > 0, 'user_id': user_id > 0,
        'duration_days': duration_days > 0, 'amount': amount >= 0, 'plan': {{trimmed plan}} <> '',
        'paid_at': paid_at IS NOT NULL}
    FROM payments
    UNION ALL SELECT 'users', MAP {'user_id': user_id > 0, 'email': {{trimmed email}} <> '',
        'display_name': {{trimmed display_name}} <> ''}
    FROM users WHERE snapshot_date = (SELECT max(snapshot_date) FROM users)
    UNION ALL SELECT 'user_profiles', MAP {'profile_id': profile_id > 0, 'user_id': user_id > 0}
    FROM user_profiles WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_profiles)
    UNION ALL SELECT 'songs', MAP {'song_id': song_id > 0, 'artist_id': artist_id > 0,
        'duration': duration >= 0, 'title': {{trimmed title}} <> '',
        'file_url': {{trimmed file_url}} <> ''}
    FROM songs
    UNION ALL SELECT 'artists', MAP {'artist_id': artist_id > 0, 'name': {{trimmed name}} <> ''}
    FROM artists
    UNION ALL SELECT 'albums', MAP {'album_id': album_id > 0, 'artist_id': artist_id > 0,
        'title': {{trimmed title}} <> ''}
    FROM albums
    UNION ALL SELECT 'genres', MAP {'genre_id': id > 0, 'name': {{trimmed name}} <> ''} FROM genres
    UNION ALL SELECT 'ads', MAP {'ad_id': ad_id > 0, 'title': {{trimmed title}} <> ''} FROM ads
    UNION ALL SELECT source_table, CASE source_table
        WHEN 'follows' THEN MAP {'follow_id': {{json_integer follow_id}} > 0,
            'user_id': {{json_integer user_id}} > 0, 'artist_id': {{json_integer artist_id}} > 0,
            'followed_at': (record ->> 'followed_at') IS NOT NULL}
        WHEN 'subscriptions' THEN MAP {'subscription_id': {{json_integer subscription_id}} > 0,
            'user_id': {{json_integer user_id}} > 0,
            'plan': {{json_text plan}} IS NOT NULL AND {{trimmed (record ->> 'plan')}} <> '',
            'start_date': {{json_time start_date}} IS NOT NULL}
        WHEN 'playlists' THEN MAP {'playlist_id': {{json_integer playlist_id}} > 0,
            'user_id': {{json_integer user_id}} > 0,
            'name': {{json_text name}} IS NOT NULL AND {{trimmed (record ->> 'name')}} <> ''}
        WHEN 'playlist_songs' THEN MAP {'playlist_id': {{json_integer playlist_id}} > 0,
            'song_id': {{json_integer song_id}} > 0,
            'position': {{json_integer position}} IS NOT NULL}
        WHEN 'song_genres' THEN MAP {'song_id': {{json_integer song_id}} > 0,
            'genre_id': {{json_integer genre_id}} > 0}
    END
    FROM records
)
SELECT
    table_name,
    'invalid_' || [test.key FOR test IN map_entries(passed) IF test.value IS NOT TRUE][1] AS reject_reason,
    count(*) AS rows_rejected
FROM tests
WHERE reject_reason IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'play_history', reject_reason, count(*) FROM {{rejected_plays}} GROUP BY reject_reason
