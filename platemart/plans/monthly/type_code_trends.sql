SELECT cd_typ_cons, sum(vol)::BIGINT AS total,
       if(count(*) > 1, round(regr_slope(vol, month_no), 14), NULL) AS slope,
       if(count(*) > 1, round(regr_intercept(vol, month_no), 14), NULL) AS intercept
FROM {{code_months}}
GROUP BY 1
