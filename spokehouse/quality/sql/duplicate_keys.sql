select *, count(key_value) as copies from model_keys group by all having copies > 1
