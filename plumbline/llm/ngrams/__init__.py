"""Word n-gram models of any order, with count tables sharded across the cluster.

N-grams are sharded by their second-to-last word. This co-locates an n-gram with its history and all
their shorter suffixes, so a single shard can normalise a history and run the full backoff recursion
for a token. The few words that are too frequent for one shard are split across several by the next
word. Values that need data from multiple shards, namely the weights of these split histories and
the probabilities of rare words, are computed and distributed with regular joins.

No pruning is applied: the model contains every word and n-gram in the training text.
"""
