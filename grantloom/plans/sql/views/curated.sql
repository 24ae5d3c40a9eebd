-- Participations with their money text read as amounts.
SELECT * EXCLUDE (ec_contribution, net_ec_contribution, total_cost, amounts),
       amounts[1] AS ec_contribution, amounts[2] AS net_ec_contribution, amounts[3] AS total_cost
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN TRY_CAST(trim(cell) AS DECIMAL(20, 2)) END
        FOR cell IN [ec_contribution, net_ec_contribution, total_cost]] AS amounts
    FROM participations)
