SELECT snapshot_date, leader_id, if(poster_path <> '', 'photo', 'text') AS message_kind,
       'https://images.example.invalid/w500' || nullif(poster_path, '') AS photo_url,
       if(poster_path <> '',
          json_object('chat_id', 'digest_channel', 'photo', photo_url, 'caption', caption, 'parse_mode', 'HTML'),
          json_object('chat_id', 'digest_channel', 'text', caption, 'parse_mode', 'HTML'))::VARCHAR AS payload
FROM digests
