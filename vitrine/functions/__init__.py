"""Column functions: vector codecs and arithmetic, point parsing, tokenisation, URLs and timestamps."""
