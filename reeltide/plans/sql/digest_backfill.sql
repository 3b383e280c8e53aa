SELECT snapshot_date, caption FROM digests
