SELECT *, coalesce(peak_hour || ':00', '-') AS peak_label,
       coalesce(printf('%.2f', nullif(avg_fare, 'NaN')), 'nan') AS fare_label,
       coalesce(printf('%.1f', nullif(avg_eta, 'NaN')), 'nan') AS eta_label
FROM ($headline_figures)
