SELECT id, (('0x' || left(md5(id || '0'), 8))::BIGINT % 100)::INTEGER AS bucket, if(bucket < 30, 'test', 'train') AS side
FROM judgements
