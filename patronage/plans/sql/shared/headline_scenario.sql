SELECT 1 AS scenario_id, 0.2::DOUBLE AS win_back_rate, 5::DECIMAL(18, 4) AS cost_per_contact
