-- Every customer's figures, score, tier and amount.
-- uses: scored_populations
SELECT * FROM scored_populations WHERE population = 'all'
