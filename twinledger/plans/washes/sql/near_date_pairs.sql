-- Distinct pairs of missing washes under a week apart.
FROM near_wash_pairs
