-- Missing washes that neither pass forgives.
SELECT * EXCLUDE (day, base_family) FROM unforgiven_washes
