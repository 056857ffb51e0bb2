"""DataFrame operators that know nothing about sales: versions, merges,
column clean-up, ranking, sketches, graph components and itemsets."""
