-- Correlation of each numeric training feature with the label, highest first.
-- Follows shared/feature_correlations.sql
SELECT feature_a AS feature, corr FROM correlations WHERE feature_b = 'C' ORDER BY corr DESC NULLS LAST, feature
