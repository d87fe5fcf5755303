-- Features whose absolute correlation with the label exceeds 0.02, highest first.
-- Follows shared/feature_correlations.sql
SELECT feature_a AS feature, corr FROM correlations
WHERE feature_b = 'C' AND abs(corr) > 0.02 ORDER BY corr DESC, feature
