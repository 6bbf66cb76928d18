-- First request of each (user, shop) pair, NULL shop matching only NULL.
SELECT r.request_id, r.user_id, r.shop_id, f.first_request_id, f.first_request_id <> r.request_id AS sticky
FROM message_requests r JOIN (
  SELECT user_id, shop_id, arg_min(request_id, (request_time, request_id)) AS first_request_id
  FROM message_requests GROUP BY 1, 2) f
ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.shop_id IS NOT DISTINCT FROM f.shop_id
