WITH RECURSIVE links AS (
    SELECT client_id, peer_id FROM client_cosines WHERE round(cosine, 9) >= 0.95
), reachable(client_id, member_id) AS (
    SELECT client_id, client_id
    FROM split_neutral_flows
    GROUP BY client_id, month_date
    HAVING sum(net_flow) <> 0
    UNION
    SELECT r.client_id, l.peer_id FROM reachable r JOIN links l ON l.client_id = r.member_id
)
SELECT client_id, min(member_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
