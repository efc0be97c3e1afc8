SELECT id, ((hour_mx - 7) // 2)::INT AS dimension, filled AS value FROM cells
