SELECT property_code, (('0x' || md5(property_code::VARCHAR)[:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 70, 'train', 'test') AS split, sightings
FROM (SELECT property_code, count(*) AS sightings FROM listings GROUP BY ALL)
