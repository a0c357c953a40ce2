SELECT vec_id, len(embedding)::INT AS dimension,
    to_base64(unhex(array_to_string([hex(x::DOUBLE::BIT::BLOB) FOR x IN embedding], ''))) AS features
FROM embeddings
WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
