-- A UTC timestamp on the local clock.
timezone('Europe/Oslo', timezone('UTC', $argument))
