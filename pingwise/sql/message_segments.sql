-- Segment key: MD5 of band:profession:interests:name:category.
SELECT request_id, md5(
  CAST(5 * floor(coalesce(profile.age, 0) / 5) AS BIGINT) || '-' || CAST(5 * floor(coalesce(profile.age, 0) / 5) + 4 AS BIGINT)
  || ':' || lower(coalesce(profile.profession, ''))
  || ':' || array_to_string(list_sort(list_filter(list_transform(string_split(coalesce(profile.interests, ''), ','),
                                                                 lambda x: lower(trim(x))), lambda x: x <> '')), ',')
  || ':' || lower(coalesce(poi.name, '')) || ':' || lower(coalesce(poi.category, ''))) AS segment_key
FROM message_requests
