-- Labels with their row counts and the vote counter each one feeds.
SELECT label, CAST(count(*) AS BIGINT) AS flows,
       CASE label WHEN 'Bot' THEN 'bot_votes' WHEN 'Web_Attack_Brute_Force' THEN 'web_bf_votes'
                  WHEN 'Web_Attack_XSS' THEN 'web_xss_votes'
                  WHEN 'Web_Attack_SQL_Injection' THEN 'web_sql_votes'
                  WHEN 'Infiltration' THEN 'infiltration_votes'
                  WHEN 'Heartbleed' THEN 'heartbleed_votes' END AS vote_counter
FROM labeled_flows GROUP BY label
