SELECT user_id, count(*) AS events, sum(amount) AS v1_total FROM ${amounts} WHERE user_id IS NOT NULL GROUP BY user_id
