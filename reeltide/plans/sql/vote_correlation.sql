SELECT CASE WHEN count(DISTINCT vote_count) > 1 AND count(DISTINCT vote_average) > 1
            THEN round(corr(vote_average, vote_count), 4) END AS vote_count_vs_avg_correlation
FROM movie_daily_stat WHERE vote_count IS NOT NULL AND vote_average IS NOT NULL
