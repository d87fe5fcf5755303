-- Pearson correlation of every ordered pair of numeric training features, pairwise complete.
-- Follows shared/feature_correlations.sql
SELECT feature_a, feature_b, corr FROM correlations
